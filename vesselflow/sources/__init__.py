"""Sources: warehouse tables, CSV archives and the raw-zone listing, Kafka records."""
