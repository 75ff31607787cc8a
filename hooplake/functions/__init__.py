"""Column expressions. All use Spark built-ins and behave the same with ANSI mode on or off."""
