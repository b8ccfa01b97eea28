"""Readers: typed table scans, raw friendship export lines and centroid files."""
