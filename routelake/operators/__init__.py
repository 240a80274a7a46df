"""DataFrame-to-DataFrame operators: cleaning, the fact join, reports and analyses."""
