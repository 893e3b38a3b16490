"""Column functions and in-task kernels: grid, geometry and scores."""
