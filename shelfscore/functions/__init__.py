"""Row-level rules, written as Spark SQL expressions so that they benefit from code generation."""
