"""Models of the series and the distance matrix. Data that scales with airports or hours stays in DataFrames."""
