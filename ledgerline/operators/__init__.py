"""DataFrame-to-DataFrame operators: type 2 history, owner resolution, ordered sequences, rules."""
