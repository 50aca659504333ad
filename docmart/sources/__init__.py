"""Readers and writers: documents, exports, text files, lake folders, warehouse tables."""
