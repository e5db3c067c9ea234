"""Image decoding, pixel transforms, encoding and file writing.

Spark's image source decodes; each transform is a short numpy function that runs on Arrow batches, row to row, so pixels are
never shuffled.
"""
