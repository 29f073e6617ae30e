"""Jobs built from the operators: the batch cleaning, the archive load, and the
queries over a warehouse folder of tables."""
