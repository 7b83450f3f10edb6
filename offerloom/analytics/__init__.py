"""Job market reports covering runs, the catalog, feeds, salaries, employers, skills and demand."""
