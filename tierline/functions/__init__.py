"""Column-expression helpers shared by the operators.

Everything here builds built-in Spark expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""
