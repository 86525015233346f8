"""Readers: text-file listings, SequenceFile record tables and real SequenceFiles."""
