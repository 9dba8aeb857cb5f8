"""Row-level rules, written as Spark SQL expressions so they are composable and benefit from codegen."""
