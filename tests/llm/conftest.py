from tests.conftest import spark  # the shared local session

__all__ = ["spark"]
