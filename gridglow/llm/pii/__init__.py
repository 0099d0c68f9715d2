"""PII detection and masking with regular expressions and a character-level BiLSTM-CRF."""
