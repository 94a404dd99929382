FROM request
