"""Read and write web archives: WARC records in ZIP packages with the WACZ layout.

archive/*.warc.gz     WARC records, one gzip member each; stored without ZIP compression
indexes/*.cdxj        one line per record with its archive, offset and length
datapackage.json      manifest of these files with their sizes and hashes
"""
