"""Small NumPy kernels that operators apply to summary statistics of bounded size."""
