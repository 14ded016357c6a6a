"""Table operators: lazy ``DataFrame -> DataFrame`` functions grouped by purpose."""
