"""Streams over a landing folder of journal files: continuous classification, and
merging revised lines into a current-lines table. Both resume from their checkpoint."""
