"""Format error messages for results and logs."""

from pyspark.errors import PythonException


def error_text(error: BaseException) -> str:
    """Return the error message without the Java or Python stack trace that Spark adds."""
    message = str(error).partition("\n\tat ")[0].strip()
    return (
        message.rpartition("\n")[2] if isinstance(error, PythonException) else message
    )
