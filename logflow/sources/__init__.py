"""Raw table schemas and readers, log parsing with quarantine, and file and catalog I/O."""
