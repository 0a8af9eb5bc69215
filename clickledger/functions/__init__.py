"""Column expressions shared by the operators, and the few numeric kernels that run inside tasks."""
