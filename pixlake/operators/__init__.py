"""``DataFrame -> DataFrame`` building blocks: schema, dedup, captioning, tagging, pixels, statistics."""
