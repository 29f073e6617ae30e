"""DataFrame -> DataFrame operators: cleaning, event parsing and export, live-feed
frames, watch boxes, inspection and type inference."""
