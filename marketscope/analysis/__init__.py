"""Market analyses implemented as DataFrame transformations over a catalog schema shared by both snapshots."""
