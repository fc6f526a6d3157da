"""Column expressions that use only Spark built-ins and behave the same with ANSI mode on or off."""
