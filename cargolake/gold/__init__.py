"""Gold layer: a star schema of 14 conformed dimensions and 10 fact tables partitioned by year."""
