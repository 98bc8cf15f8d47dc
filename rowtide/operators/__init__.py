"""DataFrame-in, DataFrame-out operators. They work on any value columns, not only on orders."""
