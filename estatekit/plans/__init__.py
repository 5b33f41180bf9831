"""Jobs and reports over the listing feed and the four normalized tables."""
