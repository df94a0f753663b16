"""The curated (silver) layer: staged extracts merged into one current row per record."""
