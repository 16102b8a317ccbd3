"""Where data comes from and goes to: feeds, landing files, stored tables."""
