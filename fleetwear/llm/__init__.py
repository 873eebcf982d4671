"""Training-data preparation: de-duplication, language and privacy scans, mixing, packing and token files."""
