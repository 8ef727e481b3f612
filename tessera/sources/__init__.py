"""Reading feeds and tables; writing table snapshots."""
