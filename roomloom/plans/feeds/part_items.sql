-- Every component as a list item and as its JSON text.
SELECT *,
    {functionRoomId: basefunctionroomid, functionRoomName: basefunctionroomname} AS item,
    json_merge_patch('{}', to_json(item))::VARCHAR AS item_json
FROM cleansed_components
