FROM answered_request
