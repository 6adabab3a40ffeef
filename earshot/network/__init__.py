"""Graph jobs over catalog ids and over the links between authors and podcasts."""
