"""Plans: layer tables, refresh and training jobs, and runnable jobs over input folders."""
