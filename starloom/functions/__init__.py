"""Column expressions. All use Spark built-ins and give the same result with ANSI mode on or off."""
