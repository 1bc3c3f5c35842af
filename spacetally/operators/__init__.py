"""``DataFrame -> DataFrame`` operators. None collects rows to the driver."""
