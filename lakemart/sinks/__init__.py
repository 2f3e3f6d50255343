"""Writers for files, tables, databases and topics."""
