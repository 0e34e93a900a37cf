"""Readers and writers: landed tables, meter files, market feeds, weather and XML documents."""
