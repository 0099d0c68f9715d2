"""Brute-force reference implementations of the geometric operators, and a PNG decoder."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def distances_km(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise haversine distances between two arrays of ``lat, lon`` rows."""
    (lat1, lon1), (lat2, lon2) = (
        np.radians(points).T[:, :, None],
        np.radians(other_points).T,
    )
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(np.sin((lat2 - lat1) / 2) ** 2 + lon_term, 1)))
    )


def unit_vectors(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    neighbours: dict[int, list[int]] = {}
    for node, neighbour in edges:
        neighbours.setdefault(node, []).append(neighbour)
        neighbours.setdefault(neighbour, []).append(node)
    labels: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def dbscan(points: np.ndarray, radius_km: float, min_neighbours: int) -> list[tuple]:
    """Run DBSCAN and return ``(index, kind, cluster)`` for each point."""
    adjacency = distances_km(points, points) <= radius_km
    is_core = adjacency.sum(axis=1) > min_neighbours
    clusters = components(np.argwhere(adjacency & is_core & is_core[:, None]).tolist())
    labels = []
    for index in range(len(points)):
        cluster = min(
            map(clusters.get, np.flatnonzero(adjacency[index] & is_core)), default=None
        )
        kind = "core" if is_core[index] else "noise" if cluster is None else "border"
        labels.append((index, kind, cluster))
    return labels


def disc_weight(radius: int, blur: int, dx: int, dy: int) -> float:
    """Compute the opacity of a Gaussian-blurred disc at ``(dx, dy)`` by direct convolution."""
    if dx * dx + dy * dy > (radius + blur) ** 2:
        return 0.0
    if blur == 0:
        return 1.0
    u, v = np.mgrid[-radius : radius + 1, -radius : radius + 1]
    variance = (blur / 2) ** 2
    kernel = np.exp(-((u - dx) ** 2 + (v - dy) ** 2) / (2 * variance)) / (
        2 * np.pi * variance
    )
    total = kernel[u * u + v * v <= radius * radius].sum()
    return 1.0 if total > 1 - 1e-13 else total


def decode_png(png: bytes) -> np.ndarray:
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, remaining = {}, png[8:]
    while remaining:
        end = 8 + int.from_bytes(remaining[:4], "big")
        assert zlib.crc32(remaining[4:end]) == int.from_bytes(
            remaining[end : end + 4], "big"
        )
        chunks[remaining[4:8]], remaining = remaining[8:end], remaining[end + 4 :]
    width, height, *format_fields = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    assert format_fields == [8, 6, 0, 0, 0]
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:].reshape(height, width, 4)
