"""A mailing service for tests. Its credentials, token and replies are made up."""

import json
import sys
from pathlib import Path
from urllib.parse import quote

from pyspark import cloudpickle

from mailroster.delivery import Credentials, Reply

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREDENTIALS = Credentials("made-up-client", "made-up-login", "made-up-password")
TOKEN = Reply(200, '"made-up-token"')
ABSENT = Reply(404)
FOUND = Reply(200, "{}")
DONE = Reply(200)


class FileBackedService:
    """A group kept as one file per receiver, so that all tasks and the test see the same.

    A write replaces the record. The file keeps the earlier ones too, so only its last line is in force.
    """

    def __init__(
        self, folder, refuses=None, refusal=400, crashes_after=None, base_url=None
    ):
        self.folder = Path(folder)
        self.refuses = refuses
        self.refusal = refusal
        self.crashes_after = crashes_after

    def request(self, method, path, body, headers):
        if path == "/login":
            return (
                TOKEN
                if json.loads(body) == vars(CREDENTIALS)
                else Reply(401, f"unknown account {body}")
            )
        assert headers["Authorization"] == "Bearer made-up-token"
        email = body and json.loads(body)["email"]
        record = self.folder / (
            path.removeprefix("/groups.json/g1/receivers").lstrip("/") or quote(email)
        )
        if method == "GET":
            return FOUND if record.exists() else ABSENT
        if email == self.refuses or record.exists() != (method == "PUT"):
            return Reply(
                self.refusal,
                json.dumps(
                    {"error": {"message": f"refused for {headers['Authorization']}"}}
                ),
            )
        with record.open("a", encoding="utf-8") as file:
            print(body, file=file)
        if email == self.crashes_after:
            raise RuntimeError("the task dies before it sees the answer")
        return DONE

    def close(self):
        pass
