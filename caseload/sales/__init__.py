"""Sales analytics: lead conversion, staff performance and channel performance."""
