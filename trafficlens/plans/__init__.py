"""The analytics jobs, each a function of a Spark session and a data folder."""
