"""DataFrame -> DataFrame operators. Each works on batch and streaming input alike."""
