"""Readers and writers: landed feed frames, the trade topic, the trade store and the catalog."""
