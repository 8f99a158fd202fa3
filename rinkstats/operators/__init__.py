"""DataFrame operators: rollups, rankings, explorer filters, history checks."""
