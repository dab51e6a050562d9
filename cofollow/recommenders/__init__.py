"""Alternative recommenders to the weekly ranking by shared fan count."""
