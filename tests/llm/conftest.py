from tests.conftest import small_dir, spark

__all__ = ["small_dir", "spark"]
