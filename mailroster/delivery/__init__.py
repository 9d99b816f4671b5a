"""Send receivers to the mailing service from Spark tasks."""

from mailroster.delivery.client import Credentials, Endpoint, LoginFailed
from mailroster.delivery.transport import HttpTransport, Reply, Transport

__all__ = [
    "Credentials",
    "Endpoint",
    "HttpTransport",
    "LoginFailed",
    "Reply",
    "Transport",
]
