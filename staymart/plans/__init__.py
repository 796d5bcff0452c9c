"""Jobs of (spark, root): the star schema build and the reports over the raw extracts."""
