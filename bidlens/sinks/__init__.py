"""Writers for reports, profiles and snapshots."""
