"""Reports on mall purchases."""
