"""Reports and refresh jobs, each a function of (spark, data_dir)."""
