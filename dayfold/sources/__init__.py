"""Readers and writers: data-set tables, landed envelopes, manifest, bronze, text tables."""
