"""Named queries over a folder of landed tables, and the batch jobs that maintain the lake."""
