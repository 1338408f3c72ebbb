"""Jobs built from the operators: loads, marts, clustering and the daily batch."""
