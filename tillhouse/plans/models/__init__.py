"""Statistical models of prices and sales, fitted by aggregation so only summary statistics are collected to the driver."""
