"""Reading and writing tables: inputs, raw shard files, the stored crawl and
saved stages."""
