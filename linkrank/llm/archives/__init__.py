"""Web archives: raw pages as Zstandard-compressed WARC files."""
