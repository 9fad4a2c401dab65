-- Every setup as a list item and as its JSON text. Merging into {} drops the null members.
SELECT *,
    {
        functionRoomSetupTypeName: setup_name,
        functionRoomSetupTypeDescription: setup_description,
        setUpTypeCapacity: capacity
    } AS item,
    json_merge_patch('{}', to_json(item))::VARCHAR AS item_json
FROM type_setups
