"""Pure-Python reference implementation of request log replay, used to test the batch and streaming jobs."""

from offerloom.serving.ledger import REQUIRED_FIELDS
from offerloom.serving.lookups import ANSWER_COLUMNS
from offerloom.serving.search import FACET_COLUMNS


def replay_requests(tables: dict[str, list[dict]]) -> tuple[list[dict], dict[int, str]]:
    """Apply write requests in order and return the final offers and the rejection reasons by request ID."""
    offers = {offer["id"]: offer for offer in tables["offer_catalog"]}
    created = []
    rejections = {}
    max_id = max(offers)
    requests = {
        (request["requested_at"], request["request_id"]): request
        for request in tables["api_requests"]
    }
    for (_, request_id), request in sorted(requests.items()):
        verb, offer_id, body = request["verb"], request["offer_id"], request["body"]
        if verb not in ("POST", "PUT", "PATCH", "DELETE"):
            continue
        is_complete = body and all(body[field] is not None for field in REQUIRED_FIELDS)
        if (verb in ("POST", "PUT") and not is_complete) or (
            verb == "PATCH" and body is None
        ):
            rejections[request_id] = "invalid"
        elif verb == "POST":
            created.append({"id": max_id + len(created) + 1, **body})
        elif offer_id not in offers:
            rejections[request_id] = "not found"
        elif verb == "DELETE":
            del offers[offer_id]
        else:
            offers[offer_id] |= {
                field: value
                for field, value in body.items()
                if verb == "PUT" or value is not None
            }
    return [*offers.values(), *created], rejections


def _is_match(offer: dict, criteria: dict) -> bool:
    location_parts = [
        offer.get(name)
        for name in ("ville", "code_postal", "departement", "region", "pays")
    ]
    offer = offer | {
        "location": None if None in location_parts else ", ".join(location_parts)
    }
    for facet, columns in FACET_COLUMNS.items():
        raw_values = (
            [criteria.get(facet)] if facet == "location" else criteria.get(facet) or []
        )
        values = [value.lower() for value in raw_values if value is not None]
        texts = [
            offer[column].lower() for column in columns if offer.get(column) is not None
        ]
        if (values or facet == "terms") and not any(
            value in text for value in values for text in texts
        ):
            return False
    return True


def replay_responses(
    tables: dict[str, list[dict]],
) -> tuple[dict[int, dict], list[dict]]:
    """Serve requests in order and return the responses by request ID (null fields omitted) and the final offers."""
    offers = {offer["id"]: dict(offer) for offer in tables["offer_catalog"]}
    responses = {}
    last_id = max(offers, default=0)
    requests = {
        (request["requested_at"], request["request_id"]): request
        for request in tables["api_requests"]
    }
    for (_, request_id), request in sorted(requests.items()):
        verb, offer_id, body = (
            request["verb"],
            request["offer_id"],
            request["body"] or {},
        )
        non_null_fields = {
            field: value for field, value in body.items() if value is not None
        }
        page = 1 if request["page"] is None else request["page"]
        size = 10 if request["page_size"] is None else request["page_size"]
        is_complete = non_null_fields.keys() >= set(REQUIRED_FIELDS)
        valid_by_verb = {
            "POST": is_complete,
            "PUT": is_complete,
            "PATCH": non_null_fields,
            "SEARCH": page >= 1 and 1 <= size <= 100,
        }
        if not valid_by_verb.get(verb, verb in ("GET", "DELETE")):
            responses[request_id] = {"status": "invalid"}
            continue
        if verb == "POST":
            offer_id = last_id = last_id + 1
            offers[offer_id] = {"id": offer_id}
        elif verb == "GET" and offer_id is None and request["id_local"] is not None:
            offer_id = max(
                (
                    key
                    for key in offers
                    if offers[key]["id_local"] == request["id_local"]
                ),
                default=None,
            )

        if verb == "SEARCH":
            ids = [
                key
                for key in sorted(offers)
                if _is_match(offers[key], request["criteria"] or {})
            ]
            responses[request_id] = {
                "status": "ok",
                "total": len(ids),
                "offer_ids": ids[(page - 1) * size : page * size],
            }
        elif offer_id not in offers:
            responses[request_id] = {"status": "not_found"}
        elif verb == "DELETE":
            responses[request_id] = {"status": "ok", "id": offers.pop(offer_id)["id"]}
        else:
            offers[offer_id] |= {"GET": {}, "PATCH": non_null_fields}.get(verb, body)
            payload = {name: offers[offer_id].get(name) for name in ANSWER_COLUMNS}
            responses[request_id] = {"status": "ok"} | {
                name: value for name, value in payload.items() if value is not None
            }
    return responses, list(offers.values())
