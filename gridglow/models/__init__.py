"""Models trained on posts: forecasting, anomaly detection, hubs, topics and text geolocation."""
