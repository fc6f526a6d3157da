"""Price history, outlier detection, and imputation methods that improve on a single median per item."""
