"""Statistical and machine learning models fitted on snapshots from all countries."""
