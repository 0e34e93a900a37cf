"""``DataFrame -> DataFrame`` operators over meter readings, market series and documents."""
