"""DataFrame operators of the risk engine, each a function of DataFrames."""
