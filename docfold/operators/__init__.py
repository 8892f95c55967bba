"""DataFrame operators: joins over link tables, validation splits, cursors and ranking."""
